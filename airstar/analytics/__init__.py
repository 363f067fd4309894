"""Reports and models built on the collected weather and air-quality history."""
