"""DataFrame operators of the media-mix workflow."""
