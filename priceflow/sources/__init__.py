"""Source readers for stored tables, fetched responses, uploads, archives and the change log."""
