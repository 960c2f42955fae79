"""Text-corpus jobs: cleaning, matching, sampling and packing documents for model training."""
