"""Reports on delays, weather and operations. Inputs can be stored tables or lazy layers."""
