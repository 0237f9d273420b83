"""DataFrame transformations, independent of paths and environments. The jobs in ``plans`` compose them."""
