"""Building blocks of the analyses: filters, lot scopes, the deed roll-up, band counts,
registrations, geometry and reshaping."""
