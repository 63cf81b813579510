-- uses: typed_lines
SELECT * FROM typed_lines WHERE ends_with(file_name, '.csv')
