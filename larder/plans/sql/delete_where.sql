SELECT * FROM std_lines WHERE sale_amount IS NOT NULL
