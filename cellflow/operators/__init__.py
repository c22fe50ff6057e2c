"""DataFrame transformations: hourly and daily aggregates, sampling, synthesis, audits."""
