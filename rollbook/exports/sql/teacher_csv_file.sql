-- Uses: upload_lines
SELECT * FROM upload_lines WHERE file_name = 'TeacherImport.csv'
