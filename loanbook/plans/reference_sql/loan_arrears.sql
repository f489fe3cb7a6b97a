SELECT * FROM arrears
