"""End-to-end jobs: branch dimension, defective-stock report, supplier fact and transfers."""
