"""Table-level jobs: the layers of the warehouse and the named jobs built on them."""
