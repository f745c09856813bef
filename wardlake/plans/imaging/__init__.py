"""Jobs that process retinal images."""
