"""Processing of lesson adds and drops made after a term's lesson lists were saved."""
