-- Uses: upload_lines
SELECT * FROM upload_lines WHERE file_name LIKE 'Stage%CLASSIMP.csv'
