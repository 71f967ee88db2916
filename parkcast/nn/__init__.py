"""Dense regression networks: architectures, NumPy kernel, distributed passes, Spark ML stages."""
