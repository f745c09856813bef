"""Jobs that summarise patient embeddings and predict outcomes from them."""
