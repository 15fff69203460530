"""Generic DataFrame transformations, independent of the video domain."""
