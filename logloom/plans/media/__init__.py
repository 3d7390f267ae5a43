"""Reports on the live video pipeline: encoder, packager and end-to-end channel health."""
