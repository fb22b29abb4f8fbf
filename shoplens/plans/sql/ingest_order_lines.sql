SELECT * FROM valid_lines
