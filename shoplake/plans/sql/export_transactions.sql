-- Every transaction row unchanged.
SELECT * FROM rev_transactions
