-- The filing does not say how much was sold.
amount_sold IS NULL
