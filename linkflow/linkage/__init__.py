"""Link ambulance arrivals to emergency attendances and evaluate link quality."""
