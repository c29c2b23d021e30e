"""DataFrame -> DataFrame operators of the feed load and its reports."""
