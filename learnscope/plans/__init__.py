"""The engagement models (silver and gold layers) and the reports built on them."""
