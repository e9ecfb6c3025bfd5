"""DataFrame-to-DataFrame operators: staging, duplicate rules, annotations and reports."""
