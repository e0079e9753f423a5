"""Table declarations and the warehouse that builds, validates and publishes them."""
