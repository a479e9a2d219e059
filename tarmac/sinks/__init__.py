"""Writers, report layouts and previews."""
