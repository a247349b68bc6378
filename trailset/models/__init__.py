"""The transformer that consumes the training set, and the baseline models it is compared against."""
