"""DataFrame-to-DataFrame operators. They do not depend on storage paths or write tables."""
