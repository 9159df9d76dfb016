"""DataFrame transformations, from raw calls to imputed sites and model features."""
