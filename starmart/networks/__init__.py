"""Graph analyses: duplicate accounts, co-purchased parts and supplier networks."""
