"""Writers: GEXF documents, ranked exports and saved reports."""
