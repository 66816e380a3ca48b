SELECT * FROM wh_lines
