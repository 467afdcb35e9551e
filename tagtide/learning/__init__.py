"""Machine learning models built from the archive, using Spark for training and inference."""
