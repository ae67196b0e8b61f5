"""Video comment jobs: weak supervision, data slicing, augmentation and spam classification."""
