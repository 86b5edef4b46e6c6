"""Read-side analytics: reports, lookups, histories, audits and forecasts, implemented as DataFrame transformations."""
