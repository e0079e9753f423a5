SELECT * FROM (VALUES ('GBP', '1010'), ('USD', '1020'), ('EUR', '1030'), ('SGD', '1040')) banks(currency, cash_account)
