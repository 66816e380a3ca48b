SELECT * FROM std_lines
