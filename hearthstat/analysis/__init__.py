"""Reports and models built on the derived measure tables."""
