-- No fund has a negative number of investors, or a hundred thousand.
num_investors < 0 OR num_investors > 99999
