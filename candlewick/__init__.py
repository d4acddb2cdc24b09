"""Returns, trading volume and regressions over daily stock prices, on PySpark."""
