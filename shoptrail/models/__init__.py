"""Models trained on the action log and the ad log."""
