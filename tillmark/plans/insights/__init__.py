"""Shopper behaviour, sales and graph analytics."""
