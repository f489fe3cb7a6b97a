SELECT * FROM delinquency
