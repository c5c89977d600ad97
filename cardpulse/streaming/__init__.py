"""The transaction and sign-up reports kept current over streams of source rows."""
