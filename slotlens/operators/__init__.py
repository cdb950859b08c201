"""DataFrame-to-DataFrame operators: validation, profiling, cleaning, facts and reports."""
