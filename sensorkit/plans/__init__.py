"""Features, feature groups and the run that computes and writes them."""
