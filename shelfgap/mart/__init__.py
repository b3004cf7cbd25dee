"""Tables, watermarks, catalog entries and maintenance for the alert mart."""
