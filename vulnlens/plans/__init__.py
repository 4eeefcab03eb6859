"""Plans: the daily rescoring job and the query entry points built from operators."""
