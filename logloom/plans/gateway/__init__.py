"""API gateway jobs: route health, account usage and request geolocation."""
