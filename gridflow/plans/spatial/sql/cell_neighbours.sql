SELECT n.*, a.town = b.town AS same_town
FROM neighbours n JOIN towns a ON a.grid_id = n.grid_id JOIN towns b ON b.grid_id = n.neighbour_id
