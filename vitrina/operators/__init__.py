"""DataFrame -> DataFrame operators of the listing workflow."""
