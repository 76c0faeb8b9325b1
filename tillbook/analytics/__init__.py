"""Analytics on the reconciled books: audits, profitability, trends and shared parcels."""
