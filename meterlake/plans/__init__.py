"""Jobs that read stored data, apply operators, write the results and report run metrics."""
