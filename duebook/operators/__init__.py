"""Domain operators: plain DataFrame-to-DataFrame functions on Spark SQL expressions."""
