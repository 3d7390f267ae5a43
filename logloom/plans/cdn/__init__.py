"""CDN jobs: traffic, latency, audience and playback quality."""
