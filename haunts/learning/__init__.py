"""Models trained on the network: clusters, latent factors, embeddings and rankers."""
