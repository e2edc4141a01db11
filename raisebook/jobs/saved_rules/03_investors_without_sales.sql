-- Investors are reported although nothing was sold.
num_investors > 0 AND amount_sold = 0
