"""DataFrame -> DataFrame transformations over events, messages and sessions."""
