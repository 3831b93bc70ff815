"""DataFrame -> DataFrame steps of the staging and archive loads."""
