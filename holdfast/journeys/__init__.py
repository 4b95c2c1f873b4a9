"""User journey analytics: sessions, funnels, channel paths and attribution."""
