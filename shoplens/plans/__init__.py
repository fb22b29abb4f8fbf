"""Jobs over a store's data folder: standard reports and table maintenance."""
