"""DataFrame-to-DataFrame operators: cohorts, spend analyses, ranking, member metrics, text."""
