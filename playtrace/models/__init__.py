"""Buyer clustering and next-month predictions, trained with MLlib."""
