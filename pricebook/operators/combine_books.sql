-- Book rows and appraisal rows stacked by column name.
SELECT * FROM book UNION ALL BY NAME SELECT * FROM appraisals
