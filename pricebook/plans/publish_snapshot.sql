-- Every book row with its snapshot date.
SELECT *, DATE '2019-07-01' AS snapshot_date FROM book
