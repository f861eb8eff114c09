"""DataFrame -> DataFrame operators of the quote lake."""
