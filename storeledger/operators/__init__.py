"""Reports, validations and estimates over the retail model."""
