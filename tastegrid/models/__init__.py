"""Rating predictors: the matrix factorization model, the bias baseline and their evaluation trials."""
